-- Golden rows of the placeholder key and its padded spellings.
{golden_rows}
SELECT * FROM golden WHERE email IN ('noemail@none.invalid', ' noemail@none.invalid ', 'noemail@none.invalid ')
