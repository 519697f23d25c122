-- Distinct cleaned box-office records.
SELECT * FROM box_office_clean
