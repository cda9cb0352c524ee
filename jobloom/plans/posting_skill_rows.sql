SELECT job_link, piece_no::INT AS piece_no, piece, nullif(lower(trim(piece, ' ')), '') AS skill
FROM (
    SELECT job_link, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS piece_no
    FROM (SELECT job_link, string_split(job_skills, ',') AS pieces FROM posting_skills)
)
