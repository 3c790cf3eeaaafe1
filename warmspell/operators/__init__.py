"""DataFrame -> DataFrame operators: cleaning, indicators, reports, models, revisions."""
