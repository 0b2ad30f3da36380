"""A panel of environmental indicators by country and year: cleaning, statistics, rankings and correlations."""
