SELECT * EXCLUDE (source) FROM days WHERE source = 'raw'
