"""The warehouse model and its reports: dimensions, facts, daily and entity roll-ups,
metric reports, quality gates, profiling audits and the layer builds."""
