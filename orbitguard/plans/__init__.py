"""Jobs: each reads the landing tables of a data folder and returns a DataFrame."""
