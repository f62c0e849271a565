"""Query plans over a folder of input tables, and the batch jobs that write the lake."""
