"""Named jobs: each is a function of (spark, folder) that reads the tables in
the folder and returns its result as a DataFrame."""
