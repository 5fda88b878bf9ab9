"""DataFrame operators: cleaning checks, profiles, windows, aggregates,
ranking, vault scoping, global ordering and parse-once staging."""
