TIMESTAMPTZ '2024-02-01 00:00:00+00'
