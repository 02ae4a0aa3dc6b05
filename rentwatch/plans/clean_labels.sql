WITH r AS (SELECT r.*, s.layout, s.apartment FROM raw_listings r JOIN sources s USING (source)),
t AS (SELECT r.*,
  regexp_replace(CASE WHEN layout IN ('header_table','header_table_lease') THEN replace(unit, 'Apt #:', '')
       WHEN layout IN ('plan_sections','plan_cards','plan_cards_contact') THEN replace(unit, 'Apartment: #', '')
       WHEN layout = 'div_grid' THEN replace(unit, '#', '') ELSE unit END, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS unit_c,
  regexp_replace(CASE WHEN layout IN ('header_table','header_table_lease') THEN replace(plan, 'Floor Plan:', '') ELSE plan END, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS plan_c,
  replace(replace(string_split(plan, ' ')[-1], '(', ''), ')', '') AS room_tok,
  CASE WHEN layout IN ('header_table','header_table_lease') THEN regexp_replace(replace(replace(bedrooms, 'Beds:', ''), 'Bed', ''), '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g')
       WHEN layout IN ('plan_sections','plan_cards','plan_cards_contact') THEN regexp_replace(replace(replace(bedrooms, 'Bedroom', ''), 's', ''), '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g')
       WHEN layout = 'div_grid' THEN replace(replace(bedrooms, 'Bed', ''), 's', '')
       WHEN layout = 'plan_modals' THEN regexp_replace(replace(bedrooms, 'Bed', ''), '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g')
       WHEN layout = 'unit_list' THEN regexp_replace(split_part(replace(replace(string_split(plan, ' ')[-1], '(', ''), ')', ''), '/', 1), '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') END AS bedrooms_c,
  regexp_replace(CASE WHEN layout IN ('header_table','header_table_lease') THEN replace(replace(baths, 'Baths:', ''), 'Bath', '')
       WHEN layout IN ('plan_sections','plan_cards','plan_cards_contact','div_grid') THEN replace(replace(baths, CASE WHEN layout = 'div_grid' THEN 'Bath' ELSE 'Bathroom' END, ''), 's', '')
       WHEN layout = 'plan_modals' THEN replace(baths, 'Bath', '')
       WHEN layout = 'unit_list' THEN replace(string_split(replace(replace(string_split(plan, ' ')[-1], '(', ''), ')', ''), '/')[-1], 'BA', '') END, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS baths_t,
  regexp_replace(CASE WHEN layout IN ('header_table','header_table_lease') THEN replace(replace(replace(sq_ft, 'Size:', ''), ',', ''), 'sf', '')
       WHEN layout IN ('plan_sections','plan_cards','plan_cards_contact') THEN replace(replace(sq_ft, 'Sq. Ft.:', ''), ',', '')
       WHEN layout = 'div_grid' THEN replace(replace(sq_ft, 'SQ.Ft', ''), ',', '')
       WHEN layout = 'plan_modals' THEN replace(replace(sq_ft, 'SF', ''), ',', '')
       WHEN layout = 'unit_list' THEN sq_ft END, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS sqft_t,
  regexp_replace(CASE WHEN layout IN ('header_table','header_table_lease') THEN replace(replace(replace(rent, 'Price:', ''), '$', ''), ',', '')
       WHEN layout = 'div_grid' THEN replace(replace(replace(rent, '$', ''), '/mo', ''), ',', '')
       WHEN layout IN ('unit_list','plan_sections','plan_cards','plan_cards_contact','plan_modals') THEN replace(replace(rent, '$', ''), ',', '') END, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS rent_t,
  regexp_replace(CASE WHEN layout IN ('header_table','header_table_lease','plan_sections','plan_cards') THEN replace(availability, 'Available:', '')
       WHEN layout = 'plan_modals' THEN replace(replace(availability, 'Available ', ''), 'Available:', '')
       WHEN layout IN ('unit_list','plan_cards_contact','div_grid') THEN availability END, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS avail_t
FROM r),
c AS (SELECT t.*,
  CASE WHEN layout = 'header_table' AND contains(bedrooms_c, 'Den') THEN 1.5
       WHEN layout IN ('header_table','header_table_lease','plan_modals') AND (contains(bedrooms_c, 'Studio') OR contains(bedrooms_c, 'Convertible')) THEN 0
       WHEN layout IN ('plan_sections','div_grid') AND contains(bedrooms_c, 'Studio') THEN 0
       WHEN layout IN ('plan_cards','plan_cards_contact','unit_list') AND bedrooms_c = 'Studio' THEN 0
       WHEN layout = 'unit_list' THEN CASE WHEN regexp_full_match(regexp_replace(replace(bedrooms_c, 'BR', ''), '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g'), '[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(replace(bedrooms_c, 'BR', ''), '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS DOUBLE) END
       ELSE CASE WHEN regexp_full_match(regexp_replace(bedrooms_c, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g'), '[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(bedrooms_c, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS DOUBLE) END END AS beds,
  CASE WHEN layout = 'unit_list' AND baths_t = 'Studio' THEN 1.0 ELSE CASE WHEN regexp_full_match(baths_t, '[0-9]+(\.[0-9]+)?') THEN CAST(baths_t AS DOUBLE) END END AS baths_n,
  CASE WHEN regexp_full_match(sqft_t, '[0-9]+(\.[0-9]+)?') THEN CAST(sqft_t AS DOUBLE) END AS sqft,
  CASE WHEN regexp_full_match(rent_t, '[0-9]+(\.[0-9]+)?') THEN CAST(rent_t AS DOUBLE) END AS rent_n,
  rent_t IS NULL OR regexp_full_match(rent_t, '[0-9]+(\.[0-9]+)?') AS rent_ok,
  CASE WHEN (layout IN ('header_table','unit_list') AND contains(avail_t, 'Now')) OR (layout = 'div_grid' AND contains(avail_t, 'IMMEDIATE'))
       THEN CAST(retrieved AS DATE)
       WHEN regexp_full_match(avail_t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(avail_t, '%m/%d/%Y') AS DATE) END AS available_date
FROM t)
SELECT source, retrieved, row_pos, unit_c AS unit, plan_c AS plan FROM c
