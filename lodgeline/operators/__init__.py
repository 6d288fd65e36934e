"""DataFrame -> DataFrame operators: filters, cleaning, audits, quality, features, ranking, model."""
