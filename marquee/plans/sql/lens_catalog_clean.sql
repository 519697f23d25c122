-- The cleaned site catalog.
SELECT * FROM site_catalog
