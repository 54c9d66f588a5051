-- Location provinces outside the sixteen official ones.
WITH loc AS (SELECT DISTINCT city, voivodeship FROM silver_postings)
SELECT voivodeship, count(*) AS n_locations FROM loc
WHERE voivodeship IS NOT NULL AND voivodeship NOT IN ('Dolnośląskie', 'Kujawsko-Pomorskie', 'Lubelskie', 'Lubuskie',
  'Łódzkie', 'Małopolskie', 'Mazowieckie', 'Opolskie', 'Podkarpackie', 'Podlaskie', 'Pomorskie', 'Śląskie',
  'Świętokrzyskie', 'Warmińsko-Mazurskie', 'Wielkopolskie', 'Zachodniopomorskie')
GROUP BY voivodeship
