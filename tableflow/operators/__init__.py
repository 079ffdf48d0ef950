"""DataFrame-to-DataFrame operators: score reports, post checks, tags, line records and
JSON, script counts and object listings."""
