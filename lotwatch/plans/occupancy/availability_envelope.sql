SELECT * EXCLUDE (basis, changed_at) FROM envelopes WHERE basis = 'snapshot'
