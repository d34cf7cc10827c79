"""Storage I/O for input files, warehouse tables and scratch space."""
