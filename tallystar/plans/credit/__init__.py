"""Credit card applications: raw data profiling and an approval prediction model."""
