"""Reading the input tables and reading and writing the stored layers."""
