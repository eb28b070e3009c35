"""Ready-to-run jobs, grouped by area.

Each job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that write output also take
``out_dir``. Rerunning with the same ``out_dir`` resumes from its state; without one, they start from scratch in the
cluster's shared directory. Jobs that can be expressed in plain SQL have a DuckDB query of the same name next to them.
"""
