"""End-to-end jobs.  Each job reads the input tables of a data folder, runs the
operators, lands its tables below the shared folder and returns its result as
a DataFrame read back from what it wrote."""
