"""Named jobs: each reads the stored tables of a data folder and returns its result rows."""
