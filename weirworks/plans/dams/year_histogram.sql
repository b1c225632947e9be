SELECT year_dam AS dam_year, count(*) AS total FROM barriers WHERE year_dam >= 1900 GROUP BY ALL
