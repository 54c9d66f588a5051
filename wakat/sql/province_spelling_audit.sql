-- Stored province spellings and their cleansed forms.
WITH g AS (SELECT voivodeship AS raw_value, count(*) AS n FROM stg_postings WHERE voivodeship IS NOT NULL GROUP BY 1)
SELECT raw_value, array_to_string(list_transform(regexp_extract_all(trim(raw_value, ' '), '[^\s-]+|[\s-]'), lambda p: upper(left(p, 1)) || lower(substr(p, 2))), '') AS cleansed, n,
       coalesce(array_to_string(list_transform(regexp_extract_all(trim(raw_value, ' '), '[^\s-]+|[\s-]'), lambda p: upper(left(p, 1)) || lower(substr(p, 2))), '') IN ('Dolnośląskie', 'Kujawsko-Pomorskie', 'Lubelskie', 'Lubuskie', 'Łódzkie',
         'Małopolskie', 'Mazowieckie', 'Opolskie', 'Podkarpackie', 'Podlaskie', 'Pomorskie', 'Śląskie',
         'Świętokrzyskie', 'Warmińsko-Mazurskie', 'Wielkopolskie', 'Zachodniopomorskie'), false) AS accepted
FROM g
