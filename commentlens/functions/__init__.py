"""Column expressions for text, timestamps, prompts, model replies and HTML."""
