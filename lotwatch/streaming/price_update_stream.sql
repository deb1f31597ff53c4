SELECT DISTINCT * FROM described_edits
