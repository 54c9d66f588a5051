-- Staging rows that cannot be narrowed to silver's bounded types, with the rules they break.
WITH f AS (
  SELECT job_id, loaded_at, job_url,
    job_id IS NOT NULL AND (NOT regexp_matches(trim(job_id, ' '), '^[0-9]+$')
                            OR length(regexp_replace(trim(job_id, ' '), '^0+', '')) > 10) AS bad_id,
    coalesce(abs(salary_min) >= 1e10, false) OR coalesce(abs(salary_max) >= 1e10, false) AS bad_salary,
    coalesce(length(trim(job_title, ' ')) > 255, false) OR coalesce(length(trim(job_description, ' ')) > 500, false)
      OR coalesce(length(trim(company_name, ' ')) > 128, false) OR coalesce(length(trim(voivodeship, ' ')) > 64, false)
      OR coalesce(length(trim(city, ' ')) > 64, false) OR coalesce(length(trim(job_url, ' ')) > 550, false)
      OR coalesce(length(trim(category_label, ' ')) > 128, false)
      OR coalesce(length(trim(category_tag, ' ')) > 128, false) AS too_long
  FROM stg_postings)
SELECT job_id, loaded_at, job_url,
       list_filter(['bad_id', 'bad_salary', 'too_long'], lambda x, i: [bad_id, bad_salary, too_long][i]) AS reasons
FROM f WHERE bad_id OR bad_salary OR too_long
