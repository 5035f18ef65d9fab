"""DataFrame-to-DataFrame operators: joins, attribution, credit models, cleaning, profiles."""
