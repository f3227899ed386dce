"""Column rules that type dump attribute text."""
