"""Analytics on the staged hands, actions and results tables. Duplicate rows are counted once."""
