"""Jobs over a data folder of Parquet tables: each takes (spark, data_dir)
and returns its result as a DataFrame. Jobs that publish files take an
optional output folder and otherwise write under a fresh folder in the
session's checkpoint directory."""
