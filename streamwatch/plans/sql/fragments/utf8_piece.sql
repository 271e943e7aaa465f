-- In hexadecimal: a run of ASCII, one whole or cut-off longer character, or one stray byte.
'(?:[0-7].)+|(?:C[2-9A-F]|D.)[89AB].'
|| '|(?:E0[AB].|ED[89].|E[1-9ABCEF][89AB].)(?:[89AB].)?'
|| '|(?:F0[9AB].|F48.|F[1-3][89AB].)(?:[89AB].){0,2}|..'
