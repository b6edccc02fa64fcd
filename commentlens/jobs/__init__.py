"""Entry points that read from paths, run the operators and save the results."""
