SELECT line_no,
       MAP {'true': true, '1': true, 'yes': true, 'false': false, '0': false, 'no': false}[
           lower(COLUMNS(['chemotherapy', 'immunotherapy', 'subseq_wbrt']))]
FROM raw_individual
