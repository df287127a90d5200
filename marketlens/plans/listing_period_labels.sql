-- Every listing with its period band.
SELECT id, days_exposition, CASE WHEN days_exposition BETWEEN 1 AND 30 THEN 'до месяца'
            WHEN days_exposition BETWEEN 31 AND 90 THEN 'от 1 до 3 месяцев'
            WHEN days_exposition BETWEEN 91 AND 180 THEN 'от 3 до 6 месяцев'
            WHEN days_exposition > 180 THEN 'от 6 месяцев и более' END AS sales_period FROM adverts
