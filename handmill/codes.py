"""Numeric codes used in the event log, and their names."""

DEAL = 303
ACTION = 304
STREET_CARDS = 305
RESULT = 306
HAND_EVENT_TYPES = (DEAL, ACTION, STREET_CARDS, RESULT)

PLAYER_JOIN = 301
SESSION_START = 307
SESSION_RESULT = 309
BLIND_RAISE = 317

# Event type names defined by the client protocol. The log also contains other, unnamed codes.
EVENT_TYPE_NAMES = {
    201: "RES_ENTRY_QUEUED",
    202: "RES_ACTION_COMPLETED",
    203: "RES_ENTRY_CANCEL_QUEUED",
    204: "RES_HAND_STARTED",
    205: "RES_TIME_REMAINED",
    206: "RES_STAMP_SENT",
    210: "RES_OPEN_FOLDED_HAND",
    212: "RES_LEAVE_COMPLETED",
    213: "RES_ENTRY_CANCELED",
    214: "RES_ADDON_COMPLETED",
    215: "RES_ADDON_READY",
    301: "EVT_PLAYER_JOIN",
    303: "EVT_DEAL",
    304: "EVT_ACTION",
    305: "EVT_DEAL_ROUND",
    306: "EVT_HAND_RESULTS",
    307: "EVT_SESSION_STARTED",
    308: "EVT_SESSION_DETAILS",
    309: "EVT_SESSION_RESULTS",
    310: "EVT_STAMP_RECEIVED",
    311: "EVT_HAND_COMPLETED",
    313: "EVT_PLAYER_SEAT_ASSIGNED",
    314: "EVT_REWARD_CHANGED",
    317: "EVT_BLIND_RAISED",
    319: "EVT_ENTRY_COMPLETED",
}

# Action type and street (phase) names, indexed by code.
ACTION_NAMES = ("CHECK", "BET", "FOLD", "CALL", "RAISE", "ALL_IN")
STREET_NAMES = ("PREFLOP", "FLOP", "TURN", "RIVER")

PAYING_ACTION_TYPES = tuple(map(ACTION_NAMES.index, ("BET", "CALL", "RAISE", "ALL_IN")))

# Sentinel values of next_action_seat when no player is left to act.
STREET_OVER = -1
HAND_OVER = -2

SEATS = 6
EMPTY_SEAT = -1
HIDDEN_CARD = -1

# Sentinel value of next_blind_unix_seconds in ring games, where the blinds never increase.
FIXED_BLINDS = -1
RING_GAME = "RING_GAME"
TOURNAMENT = "TOURNAMENT"
