SELECT * EXCLUDE (basis, changed_at), changed_at IS NOT NULL AS refreshed
FROM envelopes WHERE basis = 'updated'
