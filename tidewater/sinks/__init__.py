"""Writers whose layout Spark's built-in writers do not give directly."""
