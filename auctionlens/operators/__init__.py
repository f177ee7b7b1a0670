"""DataFrame-to-DataFrame operators: cleaning, scoring, reports, discovery,
extraction, history maintenance and analytics."""
