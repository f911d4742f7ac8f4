"""``DataFrame -> DataFrame`` analysis operators, grouped by subject."""
