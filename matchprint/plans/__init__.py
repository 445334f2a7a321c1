"""Ready-made jobs. Each takes a session and a data folder and returns a DataFrame.

A job that stores tables also takes a `work_dir`. With the same one, a second run continues from
what is there; without one, the job works in a new scratch folder.

Where a result can be stated exactly, the constant `<JOB>_SQL` beside the job does so in plain
DuckDB SQL, with no regard for scale. The tests hold each job to its statement.
"""
