-- uses: occurrences
-- The signed 32-bit x86 MurmurHash3 of each term's UTF-8 bytes, with seed 42.
WITH padded AS (
    SELECT DISTINCT term, strlen(term) AS n, hex(encode(term)) || '00000000' AS h FROM occurrences
), blocks AS (
    SELECT term, n, list_transform(
        range(0, 8 * (n // 4) + 1, 8),
        lambda i: ('0x' || h[i + 7:i + 8] || h[i + 5:i + 6] || h[i + 3:i + 4] || h[i + 1:i + 2])
            ::UBIGINT::HUGEINT * 3432918353 % 4294967296
    ) AS scaled
    FROM padded
), mixed AS (
    SELECT term, n, list_transform(
        scaled, lambda k: ((k << 15) | (k >> 17)) * 461845907 % 4294967296
    ) AS ks
    FROM blocks
), folded AS (
    SELECT term, xor(xor(list_reduce(
        list_prepend(42::HUGEINT, ks[1:n // 4]),
        lambda s, k: (((xor(s, k) << 13) | (xor(s, k) >> 19)) * 5 + 3864292196) % 4294967296
    ), ks[-1]), n) AS a
    FROM mixed
), finished AS (
    SELECT
        term,
        xor(a, a >> 16) * 2246822507 % 4294967296 AS b,
        xor(b, b >> 13) * 3266489909 % 4294967296 AS c,
        xor(c, c >> 16) AS d
    FROM folded
)
SELECT term, (d - (d >> 31) * 4294967296)::BIGINT AS hash FROM finished
