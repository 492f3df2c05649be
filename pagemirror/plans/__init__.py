"""Pipeline jobs that compose operators to read and write an environment's tables."""
