"""Jobs: each reads the stored tables below a folder and runs one report or load."""
