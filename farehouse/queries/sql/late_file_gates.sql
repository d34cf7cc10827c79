SELECT file_id, outcome,
    MAP {'unloadable': 'bronze_load', 'empty': 'bronze_validation', 'null_timestamp': 'bronze_validation',
         'constraint_violation': 'silver_transform', 'no_clean_trips': 'silver_validation'}[outcome] AS failed_stage,
    source_rows, if(outcome = 'accepted', clean_rows, NULL) AS clean_rows
FROM file_verdicts
