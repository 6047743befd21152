WITH accepted AS MATERIALIZED (
    SELECT file_kind,
        if(file_kind = 'template', fields[1:1], fields) AS field,
        if(file_kind = 'test', NULL, fields[-1]) AS label
    FROM judged_lines WHERE verdict = 'accepted'
)
SELECT file_kind AS dataset,
    split_part(field[1], '.', 1)::BIGINT AS id,
    field[2] AS date_text,
    split_part(field[3], '.', 1)::BIGINT AS user_id,
    split_part(field[4], '.', 1)::BIGINT AS product,
    split_part(field[5], '.', 1)::BIGINT AS campaign_id,
    split_part(field[6], '.', 1)::BIGINT AS webpage_id,
    split_part(field[7], '.', 1)::BIGINT AS product_category_id,
    split_part(field[8], '.', 1)::INT AS user_group_id,
    field[9] AS gender,
    split_part(field[10], '.', 1)::INT AS age_level,
    split_part(field[11], '.', 1)::INT AS user_depth,
    split_part(field[12], '.', 1)::INT AS var_1,
    split_part(label, '.', 1)::INT AS is_click
FROM accepted
