"""DataFrame -> DataFrame operators: filters, preprocessing, scoring, counting and weighting."""
