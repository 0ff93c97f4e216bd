"""Plans: the operators composed into the panel, its views and the jobs that run them."""
