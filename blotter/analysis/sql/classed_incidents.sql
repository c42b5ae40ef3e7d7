-- The incidents that have a code, with the class of their current category.
-- uses: incidents
SELECT i.*, ifnull(c.crime_class, '') AS crime_class
FROM incidents i
LEFT JOIN crime_classes c ON c.primary_type = i.category
WHERE i.iucr IS NOT NULL
