-- Successful, complete calls that set a parameter. The value is built up exactly, one bit at a time.
SELECT *, hex(input[5:36]) AS key_hex,
       list_reduce(string_split(input[37:68]::BIT::VARCHAR, '')::BIGNUM[], lambda n, b: n + n + b)::VARCHAR AS digits
FROM traces
WHERE success AND octet_length(input) >= 68 AND hex(input[1:4]) = '29AE8114'
