"""DuckDB reference queries for the similarity jobs, using brute-force pairwise comparison."""

from floatframe.plans.common_sql import distance_km
from floatframe.plans.fleet_sql import FLOAT_SUMMARIES

_Z_SCORES = ", ".join(
    f"coalesce((profile_vector[{index}] - avg(profile_vector[{index}]) OVER ())"
    f" / nullif(stddev_samp(profile_vector[{index}]) OVER (), 0), 0)"
    for index in range(1, 13)
)

# Exact nearest neighbours of every float, used as ground truth for the approximate job.
EXACT_FLEET_NEIGHBOURS = f"""WITH vectors AS MATERIALIZED (
    SELECT float_id, [{_Z_SCORES}] AS vector FROM ({FLOAT_SUMMARIES})
), distances AS (
    SELECT a.float_id, b.float_id AS similar_float_id, list_distance(a.vector, b.vector) AS distance
    FROM vectors a JOIN vectors b ON a.float_id <> b.float_id
)
SELECT float_id,
    CAST(row_number() OVER (PARTITION BY float_id ORDER BY round(distance, 9), similar_float_id) AS INTEGER) AS rank,
    similar_float_id, distance
FROM distances QUALIFY rank <= 5"""

SIMILAR_FLOATS = f"SELECT * FROM ({EXACT_FLEET_NEIGHBOURS}) SEMI JOIN search_requests USING (float_id)"

SIMILAR_EMBEDDINGS = """WITH usable AS MATERIALIZED (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), similarities AS (
    SELECT a.vec_id, b.vec_id AS neighbour_id, list_cosine_similarity(a.vector, b.vector) AS similarity
    FROM usable a JOIN usable b ON len(a.vector) = len(b.vector) AND a.vec_id <> b.vec_id
)
SELECT vec_id,
    CAST(row_number() OVER (PARTITION BY vec_id ORDER BY round(similarity, 9) DESC, neighbour_id) AS INTEGER) AS rank,
    neighbour_id, similarity
FROM similarities QUALIFY rank <= 5"""

# The reply is omitted because it is free text.
ANSWER_FLOAT_QUESTIONS = rf"""WITH summaries AS MATERIALIZED ({FLOAT_SUMMARIES}), phrases AS (
    SELECT question_id, upper(regexp_replace(question, '\s+', ' ', 'g')) AS words,
        regexp_extract(words, '\b(?:NEAREST|CLOSEST) TO (-?[\d.]+)°?([NS]?),? (-?[\d.]*\d)°?([EW]?)',
            ['north', 'side', 'east', 'half']) AS point,
        regexp_extract(words, '\b(SIMILAR TO|WHERE IS) FLOAT ([A-Z0-9]+)', ['verb', 'subject']) AS named,
        coalesce(try_cast(regexp_extract(words, '\b(\d+) FLOATS\b', 1) AS DOUBLE), 5) AS wanted
    FROM chat_questions
), asked AS MATERIALIZED (
    SELECT question_id, wanted, named.subject AS subject,
        if(point.north <> '', 'nearest', lower(split_part(named.verb, ' ', 1))) AS intent,
        try_cast(point.north AS DOUBLE) * if(point.side = 'S', -1, 1) AS latitude,
        try_cast(point.east AS DOUBLE) * if(point.half = 'W', -1, 1) AS longitude
    FROM phrases WHERE point.north <> '' OR named.verb <> ''
), vectors AS MATERIALIZED (
    SELECT float_id, [{_Z_SCORES}] AS vector FROM summaries
), candidates AS (
    SELECT question_id, wanted, float_id, {distance_km("q", "s")} AS distance, 6 AS decimals
    FROM asked q, summaries s WHERE intent = 'nearest'
    UNION ALL
    SELECT question_id, wanted, b.float_id, list_distance(a.vector, b.vector), 9
    FROM asked JOIN vectors a ON a.float_id = subject JOIN vectors b ON b.float_id <> subject WHERE intent = 'similar'
    UNION ALL
    SELECT question_id, 1, float_id, NULL, 0 FROM asked JOIN summaries ON float_id = subject WHERE intent = 'where'
), retrieved AS (
    SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY round(distance, decimals), float_id) AS place
    FROM candidates QUALIFY place <= wanted
)
SELECT question_id, CAST(coalesce(place, 0) AS INTEGER) AS rank, intent, float_id, distance, s.latitude, s.longitude,
    last_date, ocean_region, status, reports
FROM asked LEFT JOIN retrieved USING (question_id) LEFT JOIN summaries s USING (float_id)"""
