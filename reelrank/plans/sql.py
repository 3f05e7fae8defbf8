"""SQL fragments shared by the statements that restate the jobs' results."""

# The rating matrix: per (user, movie) the rating of the latest positive record.
MATRIX_SQL = """SELECT user_id, movie_id, max_by(rating, seq) AS rating, max(seq) AS seq
FROM ratings WHERE rating > 0 GROUP BY user_id, movie_id"""

# Distinct users named by the requests table.
TARGETS_SQL = "SELECT DISTINCT user_id FROM requests"

# Hash split: 'test' when the first 8 hex digits of md5('42:' || id) are 0 mod 10.
def split_sql(id_col: str) -> str:
    return (f"CASE WHEN ('0x' || substr(md5('42:' || CAST({id_col} AS VARCHAR)), 1, 8))"
            f"::UBIGINT % 10 = 0 THEN 'test' ELSE 'train' END")
