"""Read the raw inputs and parse them into validated, typed rows."""
