"""The four daily jobs and the pipeline that updates the table, runs them and logs each run."""
