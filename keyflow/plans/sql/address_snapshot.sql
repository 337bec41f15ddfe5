-- One address per id: the smallest non-null one, with the id's row count.
SELECT id, min(address) AS address, count(*) AS n_rows FROM addresses GROUP BY id
