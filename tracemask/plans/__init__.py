"""Jobs over named tables: each builds its input from the tables under a data
folder and returns the result DataFrame."""
