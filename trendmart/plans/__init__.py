"""Plans: the named queries over a folder of tables, and the composed jobs."""
