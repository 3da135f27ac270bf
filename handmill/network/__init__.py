"""Graph analyses of players and hands: co-occurrence, table reconstruction and chip flow."""
