-- Titles grossing over 70 million for studios WB, Fox and Par., zeros kept.
SELECT s.studio, count(b.title) AS n_titles
FROM (VALUES ('WB'), ('Fox'), ('Par.')) s(studio)
LEFT JOIN box_office_clean b ON b.studio = s.studio AND b.title IS NOT NULL AND b.lifetime_gross > 70000000
GROUP BY s.studio
