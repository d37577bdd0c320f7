"""End-to-end jobs over a folder of tables: each takes a session and the tables folder
(and, for jobs that write, an optional work folder) and returns a DataFrame."""
