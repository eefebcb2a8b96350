-- The listed operator's spellings according to the relabel list.
SELECT verifier FROM verifier_lists WHERE list_name = 'relabel'
