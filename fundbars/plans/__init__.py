"""Jobs that write: the incremental load, the model build and the daily run."""
