"""Query plans: each function reads a folder of tables and returns one relation."""
