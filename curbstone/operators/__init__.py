"""DataFrame -> DataFrame building blocks of the meter dataflow."""
