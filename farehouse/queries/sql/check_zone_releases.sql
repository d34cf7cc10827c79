SELECT * FROM release_checks
