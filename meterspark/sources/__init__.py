"""Reading input tables and source files, and writing results."""
