-- The staff assignments on the provider rows, as a table.
SELECT provider_id, unnest(assignments, recursive := true) FROM provider
