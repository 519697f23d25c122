-- Cleaned box-office records with each major studio's title when it grossed over 70 million.
SELECT title, studio, lifetime_gross,
       CASE WHEN lifetime_gross > 70000000 AND studio = 'WB' THEN title END AS WB_over_70m,
       CASE WHEN lifetime_gross > 70000000 AND studio = 'Fox' THEN title END AS Fox_over_70m,
       CASE WHEN lifetime_gross > 70000000 AND studio = 'Par.' THEN title END AS Par_over_70m
FROM box_office_clean
