-- The merged title catalog.
SELECT * FROM title_catalog
