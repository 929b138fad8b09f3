"""DataFrame -> DataFrame operators: cleaning, scoring, reports, audits and rules."""
